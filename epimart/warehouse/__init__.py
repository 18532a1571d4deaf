"""The star schema: staging tables, three dimensions, two fact tables and two analytics views."""
