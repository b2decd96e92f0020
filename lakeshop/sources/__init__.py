"""Inputs: the landed feed tables, raw product files and the Bronze CSV zone."""
