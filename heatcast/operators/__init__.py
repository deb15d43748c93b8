"""DataFrame-to-DataFrame operators over many series at once.

Series are identified by ``keys`` (for example ``["meter_id"]``) and ordered
by a time column.  Offsets and frames count rows of a series, not clock
hours: after a gap, "24 rows earlier" is further back than 24 hours.
"""
