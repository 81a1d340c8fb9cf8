"""Reports on the loaded star schema.

Where possible, facts are pre-aggregated by foreign key before being joined to a dimension. This keeps
the join small and avoids skew, because a hot address or date key is reduced to a single row.
"""
