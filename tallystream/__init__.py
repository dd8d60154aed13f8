"""Spark jobs for click bursts, SMS polls, a scored word list with its typing
game, and spreadsheet exports.

Every transform takes and returns DataFrames (or Columns) so that batch and
streaming jobs share one definition and Catalyst plans the whole query.
"""

__version__ = "0.1.0"
