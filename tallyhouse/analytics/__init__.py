"""Reports and analyses over the cleaned and modelled tables."""
