"""Reusable DataFrame transformations that are independent of the ticket schema."""
