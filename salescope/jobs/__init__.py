"""Runnable jobs: each takes a session and the base location of the raw tables.

A job reads the raw tables it needs, applies the library's DataFrame
functions and returns the result lazily (jobs whose work includes writing
tables return a DataFrame over what they wrote).  Parameters keep the
defaults of the analyses they run.  The jobs live in modules by area and
are all available from this package.
"""

from salescope.jobs.analyses import *
from salescope.jobs.feeds import *
from salescope.jobs.quality import *
from salescope.jobs.reporting import *
