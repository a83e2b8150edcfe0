"""Supplier invoices and purchase orders."""
