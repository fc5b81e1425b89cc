"""Landed responses, the REST data source and warehouse tables."""
