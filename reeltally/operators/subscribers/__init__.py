"""Subscription lifecycle analytics: conversion, movement, spells, survival and profiles."""
