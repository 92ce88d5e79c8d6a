SELECT * EXCLUDE origin FROM ${metadata_upsert}
