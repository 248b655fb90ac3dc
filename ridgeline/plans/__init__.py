"""Jobs that read named tables from a data folder and return result DataFrames."""
