"""Output sinks: plain tables, worklists partitioned by unit, and incremental tables written in batches."""
