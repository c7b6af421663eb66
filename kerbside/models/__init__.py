"""Models trained on trip data.

Spark aggregates trips into counts and sums whose size is bounded by the calendar and the lookup
table. Models are fitted to these aggregates, so training never iterates over individual trips.
"""
