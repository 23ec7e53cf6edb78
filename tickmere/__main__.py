from tickmere.cli import main

raise SystemExit(main())
