"""Spark jobs for road-toll balance lookups.

The package turns captured lookup requests, responses, browser-session logs and
tag pages into cleaned, stored lookup history, and reports on that history.
Everything is expressed with the DataFrame API so Catalyst plans the work; the
few stateful streaming steps use Structured Streaming's keyed state.

Layout:
    functions   column expressions (amount cleaning, JSON decoding, clocks)
    sources     table reads with schema checks, versioned writes, exports
    operators   DataFrame-to-DataFrame steps (requests, responses, reports, ...)
    plans       named jobs that read the tables of a folder and run operators
    streaming   Structured Streaming versions of the incremental jobs
"""

from tollspark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
