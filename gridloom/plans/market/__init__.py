"""Jobs for dispatch, market coupling and fleet sizing."""
