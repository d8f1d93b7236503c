"""Readers and writers for tables, delimited files, archives, directory trees and databases."""
