"""Jobs for the raw report run log and report blocks."""
