"""Writers: replaced text folders, dated Parquet folders and topic payloads."""
