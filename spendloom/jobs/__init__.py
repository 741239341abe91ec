"""Batch jobs that write data: extract, load, maintenance and the warehouse build. All are safe to stop and rerun."""
