"""eventloom: a PySpark engine for mobile-app event data.

It turns billing (subscription) CSV exports and zipped analytics JSON exports into
one unified event table, quarantines what cannot be read, keeps a per-user profile
table driven by lifecycle events (install, purchase, renewal, cancellation, expiry)
and enriches events with those profiles, in batch or with Structured Streaming.

Everything is expressed with the public DataFrame API so that Catalyst plans the
work; Python runs inside tasks only where archives and CSV files are unpacked.
"""

from eventloom.session import prepare_session

__all__ = ["prepare_session"]
