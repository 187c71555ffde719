"""Named jobs. Each takes (spark, root), reads the input tables it needs from the folder
`root` (one Parquet file or folder per table, named after the table) and returns one
DataFrame."""
