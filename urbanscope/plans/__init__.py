"""Jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that save outputs write them to a
fresh folder under the session's checkpoint root and return what they read
back, so the result proves the round trip.
"""
