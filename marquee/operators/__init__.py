"""DataFrame operators: column cleaning, de-duplication, upserts, searches and aggregates."""
