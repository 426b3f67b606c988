"""Generic DataFrame operators, independent of the clinical model.

All are designed for skewed data, where a single key may account for a third of all rows: they
either aggregate before shuffling or split each key's rows into chunks of bounded size.
"""
