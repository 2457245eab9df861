"""Inspection of physical plans, to keep jobs on the plan they were written for."""
