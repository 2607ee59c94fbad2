"""Audits, reports and market analyses built on the pricing stages."""
