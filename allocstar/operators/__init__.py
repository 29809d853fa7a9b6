"""DataFrame-to-DataFrame operators of the allocation, catalog, cloud and job realms."""
