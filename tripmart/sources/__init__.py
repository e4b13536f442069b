"""Inputs and outputs: declared schemas of the trip tables, monthly feed
reading, landing and conforming, JSON records with inferred types, and the
warehouse writer that keeps job outputs in the cluster's shared folder."""
