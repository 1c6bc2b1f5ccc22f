"""Readers for the observation table, the points table, the generic
subject/item table and the queue of documents waiting to be indexed."""
