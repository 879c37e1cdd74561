"""Composite jobs that wire operators into runnable plans."""
