"""Jobs for payers' monthly eligibility files, which list each member with their provider."""
