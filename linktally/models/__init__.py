"""Models of clients and referring sites."""
