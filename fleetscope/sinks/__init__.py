"""Jobs that write tables: ingest, export, partition publishing, history loads.

Writes are append-only or name exactly one partition, so a re-run after a
failure gives the same table: appends skip keys already present, and a
partition swap is a static ``INSERT OVERWRITE`` of that partition alone.
"""
