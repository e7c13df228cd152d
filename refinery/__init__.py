"""Catalogue refinery: Spark jobs that turn raw book, reader and rating exports into clean,
profiled, published tables, plus the reports and models built on them."""

__version__ = "0.1.0"
