"""Baseline models trained on the curated events. Only a few fitted parameters are collected to the driver."""
