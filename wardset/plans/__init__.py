"""Complete jobs on the clinical tables.

Each is a function of a session and a ``source`` that returns a DataFrame. A job that saves
something takes an ``output`` folder, and uses a new one in the shared folder if none is given.
A job that needs only the cohort's tables also takes the folder of a built database as its source.
Beside a module of jobs, ``NAME_sql`` states their results a second time, in plain SQL.
"""
