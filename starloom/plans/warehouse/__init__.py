"""Jobs that load and maintain the star schema: three dimensions and one fact table."""
