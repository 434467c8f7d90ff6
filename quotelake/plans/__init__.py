"""Batch jobs that load uploaded files through the silver and gold layers into the warehouse."""
