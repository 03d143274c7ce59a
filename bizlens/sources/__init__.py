"""Readers and writers of the stored tables and of uploaded workbooks."""
