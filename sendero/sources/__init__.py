"""Readers and writers: GPX uploads, layered tables, audit JSON Lines, raw fetches."""
