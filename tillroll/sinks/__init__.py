"""Writers: Parquet tables, CSV exports and JDBC warehouse loads."""
