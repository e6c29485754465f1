"""Operators for preparing training text at scale: deduplication, extraction, scoring, mixing, packing.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to the corpus tables of a data folder with production
parameters. Intermediate tables that are read more than once are written to the
session's shared checkpoint folder, so a lost executor never costs a whole job.
"""
