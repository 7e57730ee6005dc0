"""Structured Streaming versions of the cleaning, monthly revenue and customer RFM jobs."""
