"""Audit logs of the finance applications, and the access rights derived from them."""
