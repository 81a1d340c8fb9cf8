"""Ingestion of user records from the API: fetching, parsing, flattening and schema drift monitoring."""
