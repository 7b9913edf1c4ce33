"""Incremental and streaming jobs over the landed bronze folders.

Each job reads a feed's bronze folder (``<lake>/<feed>/run_id=.../``) as a file
stream and runs with ``trigger(availableNow=True)``: every start processes the
files landed since the last start, then stops, so one job serves the daily run
and a backfill alike. Progress lives in the checkpoint, so a stopped job
resumes where it left off without reprocessing.
"""
