"""Structured Streaming jobs over the transaction topic: hourly fraud windows,
scoring with fraud alerts, landing records in the lake, and loading new files.

Every job runs with a checkpoint, and each micro-batch writes to its own folder
named by batch id (overwritten if the batch is replayed), so a restart neither
loses nor repeats output.
"""
