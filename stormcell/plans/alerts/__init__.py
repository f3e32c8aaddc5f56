"""Transform the hail alert feed from nested JSON into flat tables, revision histories and maps.

A feed line contains *layers* of *features*. A feature is one polygon of one *revision* of an alert, sent
to one recipient, and is repeated in every poll. A *zone* is a valid polygon over the period in which its
revision was in effect.
"""
