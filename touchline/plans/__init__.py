"""Warehouse models and jobs composed from the operators: staging, marts, ingest, incremental and builds."""
