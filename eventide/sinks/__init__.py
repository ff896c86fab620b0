"""Writers: topic records, key-value upserts and the console."""
