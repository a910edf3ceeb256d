"""Jobs for processing and auditing bank statement files."""
