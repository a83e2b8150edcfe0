"""Exports to the planning tool and their import validation checks."""
