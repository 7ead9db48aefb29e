"""The star schema: dimensions, the sales fact table and its measures."""
