"""Writers: CSV, dated snapshots, trend JSON, bulk NDJSON and keyed upsert stores."""
