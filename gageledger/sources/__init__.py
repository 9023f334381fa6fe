"""Readers for table folders, landing areas and workbooks."""
