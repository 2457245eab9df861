"""Intermediate tables of the operators, stored where every executor can read them."""

from bizlens.sources.staging import stage, stage_path

__all__ = ["stage", "stage_path"]
