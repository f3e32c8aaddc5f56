"""Handover reports: per-relation KPIs and graph analysis of the neighbour relations between cells.

Cells are keyed by controller and cell ID here, since those are the only fields available for a relation's target.
"""
