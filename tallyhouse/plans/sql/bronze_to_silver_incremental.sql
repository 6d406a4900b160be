SELECT * FROM ${after_landing(bronze_to_silver)}
