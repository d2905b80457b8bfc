"""DataFrame -> DataFrame steps: typing and reports, sessions, meter analytics, reshaping, checks, sampling, merges."""
