"""Jobs over a folder of stored tables: each reads the tables, runs operators and returns a DataFrame.

Jobs that change tables write through :class:`tidemark.plans.database.Database`
and return the written table read back.
"""
