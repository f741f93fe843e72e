"""ETL from raw monthly files to the processed trip table: full rebuilds, validated releases and incremental loads."""
