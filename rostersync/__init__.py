"""Desired-versus-actual reconciliation of directory accounts on Spark.

A roster (what should exist) is compared with a directory export (what does
exist).  The library works out which accounts to create or update, which admin
grants are missing and which group memberships to add or remove, writes those
change sets partitioned by region, and applies them to produce the next
snapshot.  Every step is a DataFrame-to-DataFrame function, so Catalyst plans
the joins, pushes filters into the scans and prunes columns.

Subpackages:

* ``sources``   - declared schemas, table scans, JSON/CSV readers, change-set sink
* ``functions`` - column expressions shared by the operators
* ``operators`` - matching, classification, apply, group sync, org-unit tree
* ``plans``     - end-to-end jobs (prepare, full cycles, restart) over a table folder
* ``streaming`` - Structured Streaming upsert of roster records and live diff
"""

__version__ = "0.1.0"
