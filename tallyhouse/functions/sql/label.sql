-- $1 without outer spaces and in lower case.
lower(trim($1, ' '))
