"""touchline: a Spark-native warehouse for football match results.

Raw CSV downloads are screened, parsed and landed one (season, league) slice at a time; staging types and
deduplicates them; marts derive teams, seasons, match facts, team rows, rolling form, standings, head-to-head
records and home advantage; incremental builds merge recent loads by key; data-quality checks guard every
published table. Every step is a DataFrame function, so Catalyst plans and Spark executes it at any scale.
"""

__version__ = "0.1.0"
