"""Whole jobs and named reports, each built from the landed tables under a root folder."""
