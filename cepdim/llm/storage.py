"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from cepdim.sources.scratch import new_folder, stored

__all__ = ["new_folder", "stored"]
