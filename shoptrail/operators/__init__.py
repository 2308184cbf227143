"""DataFrame operators shared across jobs.

All of them assume heavy skew: one user, session or page may account for a third of the rows.
"""
