"""Data ingestion: fetched documents, landed JSON files and the bronze tables."""
